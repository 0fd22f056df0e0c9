"""Graph analytics on the relationships among channels and accounts."""
