"""Jobs: each function takes a session and the folder of campaign tables and
returns the result DataFrame of one analysis, reading the whole tables."""
