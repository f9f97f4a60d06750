-- Similar-sounding letters merged and the schwa deleted, case untouched.
SELECT utt_id, translate(sentence, 'ոեցժչռը', 'օէծշճր') AS text
FROM (SELECT DISTINCT * FROM utterances)
