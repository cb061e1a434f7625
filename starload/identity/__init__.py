"""Identity resolution for registrations: duplicate accounts, households and referral chains."""
