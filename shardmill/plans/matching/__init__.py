"""Entity resolution for people, companies and addresses."""
