-- Occurrences of each non-stop word (runs of a-z after lower-casing) per message.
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
),
w AS (SELECT message_id, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM x)
SELECT message_id, word, count(*) AS n FROM w WHERE NOT list_contains(['a','an','and','are','at','be','but','by','for','from','i','in','is','it','of','on','or','that','the','this','to','was','we','with','you'], word) GROUP BY ALL
