-- Each contact's e-mail and whether it is well formed.
SELECT contact_id, email,
       coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?', 's'), false) AS email_valid
FROM contacts
