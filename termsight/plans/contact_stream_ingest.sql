SELECT DISTINCT * FROM campaign_contacts
