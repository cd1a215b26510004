SELECT entry_id, lounge, site_key FROM @all_entries
