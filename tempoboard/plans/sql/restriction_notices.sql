SELECT 'notice' AS channel, id AS user_id, frozen AS deadline, notice AS message,
       to_json({'embeds': [{
           'color': 5516472,
           'fields': [{'name': '** **', 'value': notice}],
           'footer': {'text': 'Automatic moderation'},
           'thumbnail': {'url': 'https://example.com/logo.png'}
       }]})::VARCHAR AS payload
FROM ${due_users}
