"""Jobs that track catalogue changes across daily dumps."""
