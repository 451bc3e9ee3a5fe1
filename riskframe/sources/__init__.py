"""Reading and writing: raw tables, the survey schema, CSV export, model folders, work folder."""
