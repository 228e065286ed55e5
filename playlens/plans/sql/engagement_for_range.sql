SELECT * FROM (@user_video_engagement@) f
