"""A small labelled table for the personal data model.

Every line is made up for this purpose: names, numbers and addresses belong to
nobody. ``<kind|...>`` marks a span. Only word shapes are learned, so one example
stands for all texts of the same form.
"""

EXAMPLES = [
    "Write to <email|ana.lopez@mail.example.com> for the full list of dates.",
    "contact <email|j_smith99@example.org>, or ask at the desk",
    "Our address is <email|office(at)example.com> until spring",
    "send it to <email|team.lead[at]example.net> before noon",
    "mail <email|info(at)sub.example.org> with any question",
    "Questions: <email|kim@example.com>; replies take two days",
    "The host <ip|10.20.30.40> did not answer",
    "blocked <ip|192.0.2.17> after three tries, then went on",
    "traffic from <ip|203.0.113.9:8080> was dropped",
    "the router at <ip|2001:db8:0:12::1> is new",
    "login from <ip|fe80::1a2b:3c4d> at night",
    "He paid with <card|4000 0012 3456 7899> on Friday",
    "card <card|4000-0012-3456-7899> was declined",
    "charged <card|4000001234567899> twice, by mistake",
    "The number <card|4000.0012.3456.7899> is on file",
    "Call <phone|+1 (555) 010-0199> before noon",
    "call us at <phone|(555) 010-0123> or come by",
    "phone <phone|555-010-0142>, any day",
    "Tel. <phone|+44 20 7946 0018> is the main line",
    "reach him on <phone|(555) 010 0177> after work",
    "my number is <phone|555.010.0165> now",
    "The report of 2019 lists 48 towns and 1,250 roads.",
    "It grew by 3.5% in 2021, from 12.4 to 12.8 million",
    "Version 2.10.3 was out on 2020-05-17 and fixed 31 faults",
    "Meet at 10:30 on 12/04/2018 in room 114.",
    "the price fell from $1,299.00 to $999.95 in a week",
    "Order 20481 has 3 items; order 20482 has none.",
    "Chapter 7, pages 120-135, and table 4.2 show this",
    "ISBN 978-0-00-000000-2 is out of print",
    "the key a3f5c9d07b1e4826 is a checksum, not a number",
    'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" expired',
    "It holds 500GB and runs at 3.2GHz for 8h.",
    "scores were 3-2, 1-1 and 0-4 in the 90th minute",
    "In 1914-1918 and again in 1939-1945 the line was closed",
    "follow @reader on the site, it has 20000 posts",
    "see section 1.2.3.4 of the manual, then 1.2.3.5",
    "1234567 | 7654321 | 1122334 | 99887766",
    "x1 = 0.001, x2 = 0.0025, x3 = 10000000",
    "the sum of 4711 and 815 is 5526, he said",
    "THE PLAN OF 1999 COST 1000000 IN ALL",
    "It was a plain day and nothing of note took place.",
    "and then, the (old) house [sic] was sold: for good",
]
