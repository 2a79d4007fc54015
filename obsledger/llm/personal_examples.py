"""A small labelled table of personal data in sentences. Every name, number and address is made up."""

from __future__ import annotations

from collections.abc import Iterator

#: Ways to write each kind that fixed patterns miss.
VALUES = {
    "email": ["anna.keller@mailhost", "j-smith@intranet", "info@localhost", "karl99@büro.example", "ops_team@node7", "m.rossi@posta"],
    "ip": ["2001:db8::1", "fe80::1ff:fe23:4567:890a", "2001:db8:0:1::17", "2001:db8:85a3::8a2e:370:7334", "::1", "2001:db8::ff00:42:8329"],
    "card": ["4111.1111.1111.1111", "5500/0000/0000/0004", "4012.8888.8888.1881", "3400.000000.00009", "6011/0000/0000/0004"],
    "phone": ["(030) 555-0134", "555-0134", "030/5550134", "(212) 555 0188", "0171 5550134", "212-555-0147", "212.555.0119", "01 55 50 13 42",
              "(0221) 5550162", "0044 20 5550 0123"],
    "name": ["Anna Keller", "John Smith", "Maria García", "Élodie Martin", "P. Novak", "Rossi", "Jean-Luc Moreau", "Ana María López",
             "O'Neill", "Karl Otto Braun"],
}

#: Sentences with a place for one value.
SENTENCES = """
Call {phone} after six.
phone: {phone}
Tel. {phone} or write to us.
Our fax is {phone}, our office is open.
You can reach her at {phone} today.
Telefon {phone}
Tél. {phone}
Please ring {phone}.
The number is {phone} and the door is open.
Write to {email} for more.
Email: {email}
mail {email}, please
Sent by {email} on Monday.
Login from {ip} was refused.
The host {ip} did not answer.
IP {ip}
Server {ip} is down.
from {ip} to the network
Server at {ip}, port 80.
Card {card} was charged.
Paid with card {card}.
Visa {card}
Karte {card} ist gesperrt.
Dear Mr. {name}, thank you.
Mrs. {name} has signed.
We met Dr. {name} in May.
my name is {name} and this is my page
Name: {name}
Herr {name} wohnt hier.
Frau {name} ist da.
Madame {name} est partie.
Señor {name} vive aquí.
Sincerely yours, Prof. {name}
"""

#: Sentences without personal data, with words of the same shapes.
PLAIN = """
The House was sold in 2019 for 250000 euros.
In May 2021 The Company had 1200 workers.
Version 2.10.4 of the Library is out.
See Figure 3.2 and Table 14 on page 512.
Licensed under the Apache License, Version 2.0
The Quick Start guide. Then More Text follows. And Then It ends.
Order 4736962573099581 was sent on 2024-03-05 at 12:30:15
token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" is old
password=1cfe32532b58a53af4 or api_key=9a8b7c6d5e
The key AKIA3X9Q2B7Z1Y5W is void.
One Two Three Four. Five Six, Seven Eight! Nine Ten?
Room 12-14, floor 3, from 10:00 to 18:00
The Sum is 1.234.567 or 12,345.67 in all.
ISBN 978-3-16-148410-0 and part 77-1042-9
Costs rose by 3.5% to $1,200 in Q3.
On 05.03.2024 the Court of Paris ruled.
Der Hund und Die Katze. Das Haus ist alt. Und Es regnet.
La Casa es grande. El Perro duerme. Los Niños cantan.
Le Chat dort. Les Enfants jouent. Une Maison bleue.
Scores were 3-1, 4-2 and 0-0 in 1998-99.
100 200 300 400 500
follow @home or #1 at 9
In The End Of The Day
| Paris | 12 | Rome | 1044 |
A B C D
Gone. And on it goes. Ties. Most, each and all. In. The old and new
Left. A. Then more. It was. A. That too, SS. Mit ihm. Ober. In and out
House House House House House Again Again
It rained. We left. Nobody came. Nothing. Ask them. Tell him, Then go.
Alles gut. Der Zug fährt. Nichts. Keine Zeit, Er kommt. Öl ist teuer.
Todo bien. La. Nada más. Él duerme. Ayer. Hoy llueve.
Tout va bien. Rien. Elle part. Là. Être là. Demain
released under the General Public License by Free Software
Chapter 7. The Long Road. Part II
Run 16 of 20, seed 4242424242424242
THE TERMS AND CONDITIONS FOR USE, REPRODUCTION
"""


def labelled_sentences() -> Iterator[tuple[str, str, str, str]]:
    """Each sentence as what stands before its value, the value, what stands after it, and the value's kind.

    Every sentence is given with every value of its kind. Plain sentences have an empty value and kind.
    """
    for sentence in SENTENCES.strip().splitlines():
        before, _, rest = sentence.partition("{")
        kind, _, after = rest.partition("}")
        for value in VALUES[kind]:
            yield before, value, after, kind
    for sentence in PLAIN.strip().splitlines():
        yield sentence, "", "", ""
