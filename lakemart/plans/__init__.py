"""The warehouse: silver recipes, gold mart, profiles, reports, refreshes."""
