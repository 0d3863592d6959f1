"""Models of network behaviour, trained on the traffic attributed to each network."""
