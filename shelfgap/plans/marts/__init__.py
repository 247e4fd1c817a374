"""Build the star schema from the raw tables: two dimensions, three fact tables and two marts."""
