SELECT * FROM archived_posts WHERE community IN ('stocks', 'wallstreetbets', 'investing')
