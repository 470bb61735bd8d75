SELECT species.owner_id AS creature_id, species.member_id AS species_id, generations.member_id AS generation_id,
    moves.member_id AS move_id, types.member_id AS type_id,
    past.member_id AS past_type_id, past.detail AS past_types_generation_id,
    stats.member_id AS stat_id, stats.detail AS stat_value
FROM (FROM staged_bridges WHERE bridge = 'species') AS species
FULL JOIN (FROM staged_bridges WHERE bridge = 'generation') AS generations ON generations.owner_id = species.member_id
LEFT JOIN (FROM staged_bridges WHERE bridge = 'move') AS moves ON moves.owner_id = species.owner_id
LEFT JOIN (FROM staged_bridges WHERE bridge = 'type') AS types ON types.owner_id = species.owner_id
LEFT JOIN (FROM staged_bridges WHERE bridge = 'past_type') AS past ON past.owner_id = species.owner_id
LEFT JOIN (FROM staged_bridges WHERE bridge = 'stat') AS stats ON stats.owner_id = species.owner_id
