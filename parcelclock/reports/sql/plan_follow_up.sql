SELECT * FROM followed_up
