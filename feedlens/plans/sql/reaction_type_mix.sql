SELECT ReactionType AS reaction_type, count(*)::BIGINT AS reactions,
       CASE WHEN ReactionType = 'Like' THEN 'like' WHEN ReactionType = 'Recast' THEN 'recast' ELSE 'other' END
           AS counted_as
FROM reactions
GROUP BY ReactionType
