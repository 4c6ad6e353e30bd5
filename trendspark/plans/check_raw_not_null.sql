SELECT * FROM raw_videos WHERE video_id IS NULL OR country_code IS NULL
