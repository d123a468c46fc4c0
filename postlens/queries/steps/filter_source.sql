SELECT post_id, source FROM scored_posts WHERE source IN ('forum_shoppers', 'feed_shoppers')
