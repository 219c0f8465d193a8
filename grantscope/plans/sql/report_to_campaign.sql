-- uses: publish_review_feed as campaign_feed, campaign_items
SELECT * FROM campaign_items
