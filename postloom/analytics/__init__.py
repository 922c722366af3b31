"""Reports on posts, authors, hashtags, subjects and links."""
