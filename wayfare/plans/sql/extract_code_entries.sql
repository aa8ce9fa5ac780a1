SELECT DISTINCT file_name, section, code, label FROM label_entries
