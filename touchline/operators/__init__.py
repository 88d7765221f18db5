"""``DataFrame -> DataFrame`` building blocks of the star schema and analytics."""
