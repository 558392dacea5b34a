-- uses: drop_folder_listing
SELECT d.* FROM drop_folder_listing d
WHERE NOT EXISTS (SELECT 1 FROM loaded_files m
                  WHERE m.path = d.path AND m.length = d.length AND m.modification_time = d.modification_time)
