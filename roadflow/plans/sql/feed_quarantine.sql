SELECT * FROM @message_problems()
