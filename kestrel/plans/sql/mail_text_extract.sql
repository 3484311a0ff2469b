-- Subject lines, a space, and the body after the first blank line of each message, with its spam label.
WITH m AS (
  SELECT message_id, CASE WHEN folder = 'spam' THEN 1 ELSE 0 END AS label, replace(raw, chr(13) || chr(10), chr(10)) AS t FROM mail_messages
),
x AS (
  SELECT message_id, label,
         array_to_string(list_transform(regexp_extract_all(t, '(?m)^Subject:(.*)$', 1), lambda s: trim(s)), ' ') || ' ' ||
         CASE WHEN starts_with(t, chr(10)) THEN substr(t, 2)
              WHEN strpos(t, chr(10) || chr(10)) > 0 THEN substr(t, strpos(t, chr(10) || chr(10)) + 2)
              ELSE t END AS text
  FROM m
)
SELECT message_id, label, text FROM x
