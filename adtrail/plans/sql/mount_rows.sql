SELECT * FROM mount_rows
