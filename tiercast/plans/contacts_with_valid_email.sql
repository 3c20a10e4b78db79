-- Contacts whose e-mail is well formed.
SELECT * FROM contacts
WHERE coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?', 's'), false)
