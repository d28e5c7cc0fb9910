-- Space separators (Zs), built from code points.
WITH k AS (
    SELECT chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288) AS zs
),
acts AS (
    SELECT Fid AS actor, lower(trim(substr(TargetCastId, instr(TargetCastId, ':') + 1), k.zs)) AS key,
           (ReactionType = 'Like')::INT AS likes, (ReactionType = 'Recast')::INT AS recasts, 0 AS replies
    FROM reactions CROSS JOIN k
    WHERE ReactionType IN ('Like', 'Recast')
    UNION ALL
    SELECT Fid, lower(trim(substr(ParentCastId, instr(ParentCastId, ':') + 1), k.zs)), 0, 0, 1
    FROM casts CROSS JOIN k
    WHERE ParentCastId <> ''
),
owners AS (SELECT lower(trim(Hash, k.zs)) AS key, min(Fid) AS owner FROM casts CROSS JOIN k GROUP BY 1),
members AS (SELECT DISTINCT run_date, user_id, cluster FROM cluster_runs),
pairs AS (
    SELECT a.run_date, a.cluster AS from_cluster, b.cluster AS to_cluster, sum(likes)::BIGINT AS likes,
           sum(recasts)::BIGINT AS recasts, sum(replies)::BIGINT AS replies
    FROM acts JOIN owners USING (key)
    JOIN members a ON a.user_id = actor
    JOIN members b ON b.user_id = owner AND b.run_date = a.run_date
    GROUP BY ALL
)
SELECT *, likes + 3 * recasts + 5 * replies AS engagement_score,
       engagement_score / sum(engagement_score) OVER (PARTITION BY run_date, from_cluster) AS share
FROM pairs
