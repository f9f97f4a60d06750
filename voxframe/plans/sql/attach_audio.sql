-- Each clip with the byte length of the stored file whose name matches its path.
SELECT u.utt_id, u.path, octet_length(c.content)::BIGINT AS n_bytes
FROM (SELECT DISTINCT utt_id, path FROM utterances) u
LEFT JOIN clips c ON regexp_extract(c.path, '([^/]*)$', 1) = u.path
