SELECT * FROM tag_loads
