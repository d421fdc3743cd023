-- Needs a table held_out_ids of the documents that are kept from training. The end token is a space.
WITH tokens AS (SELECT doc_id, unnest(list_append(words, ' ')) AS token FROM {{lower_words}}),
counts AS (SELECT token, count(*) AS seen FROM tokens ANTI JOIN held_out_ids USING (doc_id) GROUP BY ALL)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
