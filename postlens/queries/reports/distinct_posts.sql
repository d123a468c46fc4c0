FROM history_rows WHERE copy_no = 1
