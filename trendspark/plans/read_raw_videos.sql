SELECT * FROM raw_videos
