-- hy-AM clips of train, validation and test, each once.
SELECT DISTINCT * FROM utterances
WHERE locale = 'hy-AM' AND split IN ('train', 'validation', 'test')
