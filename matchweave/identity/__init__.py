"""Entity resolution: determine which provider ids refer to the same team, player or match."""
