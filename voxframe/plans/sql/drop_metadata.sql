-- Every row, repeats included, without speaker and vote columns.
SELECT utt_id, split, path, sentence FROM utterances
