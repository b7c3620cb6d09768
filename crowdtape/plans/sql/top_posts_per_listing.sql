SELECT * FROM top_posts
