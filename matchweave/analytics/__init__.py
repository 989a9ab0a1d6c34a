"""Analytics on prices, results and squads, joined by canonical id and free of look-ahead bias."""
