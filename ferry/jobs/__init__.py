"""Jobs over the shop source database: each takes a session and the folder of its tables."""
