"""Reading shop tables and writing the campaign's own tables."""
