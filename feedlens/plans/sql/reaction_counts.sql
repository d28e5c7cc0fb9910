-- Space separators (Zs) and Python's white space, built from code points.  DuckDB lower-cases
-- U+0130 to a plain i, so the cleaning rule spells out its full mapping (i plus U+0307).
WITH k AS (
    SELECT chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288) AS zs,
           chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(8232) || chr(8233) AS ws
)
SELECT lower(trim(substr(TargetCastId, instr(TargetCastId, ':') + 1), k.zs)) AS target_key,
       count(*)::BIGINT AS total_reactions,
       sum(CASE WHEN ReactionType = 'Like' THEN 1 ELSE 0 END)::BIGINT AS likes_count,
       sum(CASE WHEN ReactionType = 'Recast' THEN 1 ELSE 0 END)::BIGINT AS recasts_count
FROM reactions CROSS JOIN k
GROUP BY 1
