-- Space separators (Zs) and Python's white space, built from code points.  DuckDB lower-cases
-- U+0130 to a plain i, so the cleaning rule spells out its full mapping (i plus U+0307).
WITH k AS (
    SELECT chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288) AS zs,
           chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(8232) || chr(8233) AS ws
),
rc AS (
    SELECT lower(trim(substr(TargetCastId, instr(TargetCastId, ':') + 1), k.zs)) AS key,
           count(*) AS total_reactions,
           sum(CASE WHEN ReactionType = 'Like' THEN 1 ELSE 0 END) AS likes_count,
           sum(CASE WHEN ReactionType = 'Recast' THEN 1 ELSE 0 END) AS recasts_count
    FROM reactions CROSS JOIN k
    GROUP BY 1
),
pc AS (
    SELECT lower(trim(substr(ParentCastId, instr(ParentCastId, ':') + 1), k.zs)) AS key,
           count(*) AS reply_count
    FROM casts CROSS JOIN k
    WHERE ParentCastId IS NOT NULL AND ParentCastId <> ''
    GROUP BY 1
),
pe AS (
    SELECT c.Fid AS user_id, c.Hash AS post_hash, lower(trim(c.Hash, k.zs)) AS post_key, c.Text AS text,
           TIMESTAMP '2021-01-01 00:00:00' + to_seconds(c.Timestamp) AS datetime,
           coalesce(rc.likes_count, 0)::BIGINT AS likes_count,
           coalesce(rc.recasts_count, 0)::BIGINT AS recasts_count,
           coalesce(pc.reply_count, 0)::BIGINT AS reply_count,
           coalesce(rc.total_reactions, 0)::BIGINT AS total_reactions
    FROM casts c CROSS JOIN k
    LEFT JOIN rc ON lower(trim(c.Hash, k.zs)) = rc.key
    LEFT JOIN pc ON lower(trim(c.Hash, k.zs)) = pc.key
),
um AS (
    SELECT user_id,
           count(DISTINCT post_hash)::BIGINT AS cast_count,
           sum(likes_count)::BIGINT AS total_likes,
           sum(recasts_count)::BIGINT AS total_recasts,
           sum(total_reactions)::BIGINT AS total_reactions,
           sum(reply_count)::BIGINT AS total_replies,
           avg(likes_count)::DOUBLE AS avg_likes_per_cast,
           avg(recasts_count)::DOUBLE AS avg_recasts_per_cast,
           avg(reply_count)::DOUBLE AS avg_replies_per_cast,
           (sum(likes_count) + 3 * sum(recasts_count) + 5 * sum(reply_count))::BIGINT AS popularity_score
    FROM pe
    WHERE text IS NOT NULL AND length(text) > 0
    GROUP BY user_id
)
SELECT user_id, cast_count, total_likes, total_recasts, total_replies, total_reactions, popularity_score
FROM um
WHERE cast_count >= 5
