"""Writers: CSV and text folders, upsert tables, topics and request senders."""
