SELECT contact_id, split FROM {{_prepared}}
