"""Export server tables as dumps: delimited text, schema files and ZIP archives."""
