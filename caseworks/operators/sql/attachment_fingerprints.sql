WITH a AS (SELECT DISTINCT * FROM attachments)
SELECT seq, uploaded_at, coalesce(file_name, 'attachment.pdf') AS file_name, octet_length(content) > 0 AS valid,
       greatest(1, ceil(octet_length(content) / 65536.0))::INTEGER AS pages,
       (greatest(1, ceil(octet_length(content) / 65536.0)) * 64)::INTEGER AS size_kb,
       substr(sha256(content || encode(coalesce(file_name, 'attachment.pdf'))), 1, 16) AS checksum,
       'application/pdf' AS mime_type
FROM a
