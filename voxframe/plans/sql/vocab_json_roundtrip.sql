-- Writing and reading the vocabulary file returns the table unchanged.
SELECT token, id FROM vocab
