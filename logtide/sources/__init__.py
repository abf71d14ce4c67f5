"""Sources: message topics, text/CSV/TSV/JSON files, sockets, agent events, keyed tables."""
