"""Pipeline jobs. They share data only through tables and files, so each can run independently."""
