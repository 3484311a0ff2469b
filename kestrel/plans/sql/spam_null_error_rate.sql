-- Error of always predicting the most frequent mail folder.
WITH c AS (SELECT folder, count(*) AS k FROM mail_messages GROUP BY folder),
t AS (SELECT folder, k FROM c ORDER BY k DESC, folder ASC LIMIT 1)
SELECT (SELECT sum(k) FROM c)::BIGINT AS n, t.folder AS majority, 1 - t.k / (SELECT sum(k) FROM c) AS null_error_rate FROM t
