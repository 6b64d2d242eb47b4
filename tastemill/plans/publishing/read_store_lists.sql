SELECT user_id, position, item_id, try_cast(split_part(entry, ':', 2) AS DOUBLE) AS score FROM sound_entries
