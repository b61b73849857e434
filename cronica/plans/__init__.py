"""Jobs of (session, tables folder) that wire stored tables to the operators."""
