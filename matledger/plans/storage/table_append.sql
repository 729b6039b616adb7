SELECT * FROM moves_practiced
