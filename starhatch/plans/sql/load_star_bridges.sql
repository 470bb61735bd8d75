SELECT bridge, owner_id, member_id, detail FROM staged_bridges
