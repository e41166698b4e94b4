"""Build the station list from the directory service and use it to plan crawls."""
