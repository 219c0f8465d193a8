-- uses: stored_feed_texts as campaign_feed, campaign_items
SELECT * FROM campaign_items
