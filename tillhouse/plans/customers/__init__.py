"""Jobs that analyse customer ordering behaviour over time."""
