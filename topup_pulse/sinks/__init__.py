"""Writers: key-value store, landed tables, relational stores with transactional offsets."""
