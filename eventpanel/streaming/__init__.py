"""Result tables that are updated incrementally from file streams or batch deliveries."""
