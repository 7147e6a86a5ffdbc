"""Reading the warehouse tables, parsing CSV deliveries and maintaining the warehouse."""
