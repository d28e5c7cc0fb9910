SELECT (SELECT count(*) FROM casts)::BIGINT AS posts,
       (SELECT count(*) FROM reactions)::BIGINT AS reactions,
       (SELECT count(DISTINCT Fid) FROM casts)::BIGINT AS authors,
       (SELECT min(TIMESTAMP '2021-01-01 00:00:00' + to_seconds(Timestamp)) FROM casts) AS first_post,
       (SELECT max(TIMESTAMP '2021-01-01 00:00:00' + to_seconds(Timestamp)) FROM casts) AS last_post
