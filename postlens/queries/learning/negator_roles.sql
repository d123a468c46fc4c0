-- The negators for which learn_negation_heads predicts a head. The predictions themselves come from a learnt model.
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY post_id) AS tokens FROM tokenize_posts),
negators AS (
    SELECT *, len(heads) = tokens AND len([head FOR head IN heads IF head >= 0 AND head < tokens]) = tokens AS usable
    FROM counted LEFT JOIN post_parses USING (post_id) WHERE word IN ('не', 'нет', 'ни', 'никогда'))
SELECT post_id, pos, if(usable, if(post_id % 5 = 0, 'test', 'train'), 'unparsed') AS role,
       if(usable, heads[pos + 1], NULL) AS tree_head
FROM negators
