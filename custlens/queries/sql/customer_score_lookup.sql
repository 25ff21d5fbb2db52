SELECT * FROM {rfm_segments} WHERE customer_id IN (SELECT customer_id FROM campaign_members)
