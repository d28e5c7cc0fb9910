-- White space, built from code points.
WITH k AS (
    SELECT chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(8232) || chr(8233) AS ws
),
given AS (
    SELECT DISTINCT clustering_id, label_run, cluster, lower(trim(topic.label, k.ws)) AS label
    FROM (SELECT clustering_id, label_run, cluster, unnest(topics) AS topic FROM label_runs) CROSS JOIN k
    WHERE trim(topic.label, k.ws) <> ''
),
runs AS (SELECT DISTINCT clustering_id, label_run FROM label_runs),
pairs AS (
    SELECT a.clustering_id, a.label_run AS run_a, b.label_run AS run_b
    FROM runs a JOIN runs b ON a.clustering_id = b.clustering_id AND a.label_run < b.label_run
),
either AS (
    SELECT p.clustering_id, run_a, run_b, cluster, label, count(*) AS runs,
           count(*) FILTER (label_run = run_a) AS in_a, count(*) FILTER (label_run = run_b) AS in_b
    FROM pairs p JOIN given g ON g.clustering_id = p.clustering_id AND g.label_run IN (run_a, run_b)
    GROUP BY ALL
),
clusters AS (
    SELECT clustering_id, run_a, run_b, cluster, count(*) AS labels, count(*) FILTER (runs = 2) AS shared
    FROM either GROUP BY ALL HAVING sum(in_a) > 0 AND sum(in_b) > 0
)
SELECT clustering_id, run_a, run_b, count(cluster)::BIGINT AS clusters, coalesce(sum(shared), 0)::BIGINT AS shared,
       coalesce(sum(labels), 0)::BIGINT AS labels, sum(shared) / sum(labels) AS agreement
FROM pairs LEFT JOIN clusters USING (clustering_id, run_a, run_b)
GROUP BY ALL
