-- Stored files: name after the last '/', byte length, and the RIFF/WAVE signature.
SELECT regexp_extract(path, '([^/]*)$', 1) AS file_name, octet_length(content)::BIGINT AS n_bytes,
  coalesce(starts_with(hex(content), '52494646') AND substr(hex(content), 17, 8) = '57415645', false) AS is_riff
FROM clips
